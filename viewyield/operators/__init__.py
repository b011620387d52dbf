"""Analysis steps: each takes and returns DataFrames and plans lazily."""
