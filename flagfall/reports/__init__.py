"""Business reports over cleaned trips."""
