"""Sources: the landing zone's files and the JSON readers that consume them."""
