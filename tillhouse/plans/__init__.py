"""The warehouse layers, the job that runs them, and table maintenance."""
