"""Training-data preparation: filtering, de-duplication, scanning, packing and search."""
