"""Jobs that incrementally update stored tables from new loads instead of rebuilding them."""
