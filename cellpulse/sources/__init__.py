"""Reading raw tables and landing folders; storing the layered lake."""
