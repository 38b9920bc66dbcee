"""Table readers and writers for exports, versioned output directories and CSV files."""
