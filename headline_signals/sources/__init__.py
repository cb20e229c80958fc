"""Reading stored inputs, parsing raw payloads, and writing results."""
