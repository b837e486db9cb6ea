"""DataFrame-to-DataFrame operators: parse, decode, aggregate, flag, look up."""
