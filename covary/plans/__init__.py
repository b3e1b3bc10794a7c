"""Jobs: each reads one dataset folder and returns a DataFrame, writing its side outputs."""
