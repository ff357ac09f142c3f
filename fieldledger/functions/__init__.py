"""Column expressions: text cleaning, times, codes and JSON."""
