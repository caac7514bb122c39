WITH standard AS ({standard_feed}), {analysis_outputs}
