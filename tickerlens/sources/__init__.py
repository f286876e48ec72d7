"""Readers and writers: master tables, message topics, provider payloads and the serving store."""
