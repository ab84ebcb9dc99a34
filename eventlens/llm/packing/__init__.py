"""Pack tokenized documents into training sequences while minimising padding."""
