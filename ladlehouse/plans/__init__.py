"""Business rules as DataFrame transformations, shared by batch loads, streams and reports."""
