"""Writers: durable versioned tables and report files."""
