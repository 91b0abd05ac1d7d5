"""Reading logs and keyed records, codecs, and report sinks."""
