"""Column expressions for payloads, times, terms and summaries. All run natively in the JVM."""
