"""Writers: table appends with metrics, batch-atomic stores and archiving."""
