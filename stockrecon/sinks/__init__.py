"""Writers: the snapshot history, CSV exports, report text and outboxes."""
