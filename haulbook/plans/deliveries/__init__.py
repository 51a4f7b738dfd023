"""Shipment-level data parsed from the delivery lines of statement PDFs."""
