"""Jobs: layer builds, model training and the playing-style clustering run."""
