"""Financial advisor data: monthly vendor extracts, campaign marts, analytics and models."""
