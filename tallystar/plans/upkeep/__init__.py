"""Table maintenance: updates, upserts, version histories and summary refreshes."""
