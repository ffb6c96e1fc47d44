"""Jobs on the raw JSON payloads, which are stored in full so that history can be searched, audited and reprocessed."""
