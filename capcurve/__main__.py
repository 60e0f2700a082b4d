import sys

from capcurve.cli import main

sys.exit(main())
