"""Output sinks: intermediate tables, stored tables, JSON documents and the document store."""
