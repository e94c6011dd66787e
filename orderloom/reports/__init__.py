"""Reports for warehouse operations, accounting and export monitoring."""
