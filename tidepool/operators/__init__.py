"""DataFrame -> DataFrame building blocks, parameterised by their key and measure columns."""
