"""HTML main content extraction: gradient-boosted trees score DOM nodes, and a decoder picks one consistent subtree."""
