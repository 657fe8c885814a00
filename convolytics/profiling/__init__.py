"""Build fan profiles from transcripts: chunking, model requests, reply parsing and merging."""
