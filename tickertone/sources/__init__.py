"""Readers and writers for stored responses, the landing zone and the warehouse."""
