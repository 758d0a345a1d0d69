"""Column expressions for payloads, money and time. All of them run inside the JVM."""
