"""Batch jobs composed from the operators and sources: landing, cleaning, publishing,
merging, and the dashboard figures."""
