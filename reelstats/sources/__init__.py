"""Reading the tables and the raw text delivery, and writing versioned outputs."""
