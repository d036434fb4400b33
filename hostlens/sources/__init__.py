"""Reading inputs under declared schemas, and storing results safely."""
