"""Readers and writers: fetch tables, seed lists, the JSON thread archive, keyed stores."""
