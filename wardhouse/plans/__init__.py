"""The warehouse build, its checks and its reports, as DataFrame plans."""
