"""Native Column builders and the SQL functions registered on top of them."""
