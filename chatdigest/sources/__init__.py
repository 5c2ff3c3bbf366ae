"""Readers and writers for the topic, the index, the text log and the tables that jobs maintain."""
