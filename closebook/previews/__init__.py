"""Previews of a run's inputs and intermediate data, for setting up configs and explaining their results."""
