"""Flight message format, publishing, and batch audits of topic contents."""
