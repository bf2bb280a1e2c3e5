"""Jobs that profile data, exactly or from samples and sketches, before full validation."""
