"""The five business reports produced by every batch run."""
