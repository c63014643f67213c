"""Column expressions that stay inside the JVM: text cleaning, JSON sequence parsing, vector math, formatting, join helpers."""
