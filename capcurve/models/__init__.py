"""The rating projector, the pay curve and the model registry that versions both."""
