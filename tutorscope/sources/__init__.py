"""Raw inputs read by declared schema, the CSV export reader, and the versioned result store."""
