"""Tables updated incrementally by Structured Streaming as files arrive in a landing folder."""
