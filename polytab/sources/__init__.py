"""Sources: manifests, package descriptors and CSV file texts."""
