"""Raw feeds in, typed tables out: schemas, readers, flatteners and writers."""
