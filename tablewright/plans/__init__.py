"""Physical shapes reused by several operators, written with the DataFrame API."""
