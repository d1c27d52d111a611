"""DataFrame -> DataFrame operators of the earned-hours method."""
