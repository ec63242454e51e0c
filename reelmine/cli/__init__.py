"""Command-line interface. Each public function in the command modules is a subcommand; see :mod:`.main`."""
