"""Jobs that repair, backfill and compact stored bronze and silver tables."""
