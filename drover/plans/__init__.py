"""Jobs: each takes a Spark session and a release archive folder and returns a DataFrame."""
