"""Jobs over a landing zone: each takes (spark, folder of tables) and returns a DataFrame."""
