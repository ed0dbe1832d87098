"""DataFrame-to-DataFrame operators over tables and change feeds."""
