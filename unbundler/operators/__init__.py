"""DataFrame-to-DataFrame building blocks of the breakout and its reports."""
