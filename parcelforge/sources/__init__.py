"""Readers and writers: delimited files, versioned folders, the paged feature service, JDBC."""
