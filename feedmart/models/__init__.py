"""The model layers: staged sources, cross-platform content and the three marts."""
