"""Data models built on ingested transfers: staging, customer metrics and the five marts."""
