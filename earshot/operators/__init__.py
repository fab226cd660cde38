"""DataFrame operators for any implicit feedback dataset.

The operators share these schemas:

* interactions: ``user_id, item_id, weight``
* pairs: interactions with one row per user and item
* links: the distinct ``user_id, item_id`` of interactions
* catalog: ``item_id, item_name``
* members: users and items in one table, as ``kind`` (``'user'`` or ``'item'``) and ``id``
"""
