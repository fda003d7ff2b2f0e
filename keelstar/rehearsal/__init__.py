"""Valid synthetic orders, and export files with known defects, for dry-running loads."""
