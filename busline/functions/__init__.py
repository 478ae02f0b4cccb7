"""Column expressions: JSON codecs for the payloads and UTC time helpers."""
