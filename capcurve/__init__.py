"""Project player performance from game logs and compare it with salaries using Spark."""

__version__ = "0.2.0"
