"""DataFrame transformations: decoding, per-key reduction, merging and ordered scans."""
