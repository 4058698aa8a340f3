"""Source table readers and storage for job outputs."""
