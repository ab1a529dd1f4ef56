"""Table schemas, readers and writers: catalog snapshots, the flat layout, landed pages."""
