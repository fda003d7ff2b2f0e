"""Jobs that write to the warehouse: staging files, recording history, and building and upserting the mart."""
