"""The NumPy and Arrow arithmetic that the corpus operators run inside their tasks."""
